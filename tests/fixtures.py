"""Small raw deliveries with edge cases, written as text files for the readers.

All titles, keys and values are made up for the tests. In the TSV blocks ``|`` stands for
a tab; the catalog's last record spans two lines inside a quoted field.
"""

import os

BASICS_TSV = """tconst|titleType|primaryTitle|extra|startYear|genres
tt1|movie|Blue Harbor|x|1999|Drama,Crime
tt2|tvEpisode|blue harbor|x|2015|Comedy
tt3|movie|No Year|x|\\N|Drama
tt4|movie|Unrated|x|2001|Drama
tt5|short|Zero Votes|\\N|2020|Short
tt6|movie|Bad Year|x|abc|Horror
tt7|movie|"Open Quote|x|2005|Drama
tt8|movie|Café, Late|x|2010|Romance
""".replace("|", "\t")

RATINGS_TSV = """tconst|averageRating|numVotes
tt1|8.1|999
tt2|6.5|9
tt3|9.0|500
tt5|7.0|0
tt6|6.5|9
tt7|5.0|\\N
tt8|7.5|99
tt9|9.9|1000
""".replace("|", "\t")

CATALOG_CSV = """show_id,type,title,extra,date_added,release_year,rating,duration,listed_in
s1,Movie, BLUE HARBOR ,x,"September 25, 2021",1999,PG-13,90 min,"Dramas, Thrillers"
s2,Movie,No Year,x,"May 1, 2020",2000,R,95 min,Dramas
s3,Movie,Unrated,x,,2001,PG,80 min,Dramas
s4,TV Show,Zero Votes,x," August 4, 2017",2020,,2 Seasons,Kids
s5,Movie,Bad Year,x,"February 30, 2020",n/a,R,88 min,Horror
s6,Movie,,x,"May 1, 2020",2000,R,70 min,Dramas
s7,Movie,Blue Harbor,x,"May 1, 2020",,R,70 min,Dramas
s8,Movie,"Cafe, Late",x,"May 1, 2020",2010,PG,99 min,Romance
s10,Movie,"CAFÉ, LATE","say ""hi"",
twice","May 2, 2020",2010,PG,99 min,Romance
"""


def write_fixture_files(folder: str) -> dict[str, str]:
    paths = {}
    for name, text in (("basics.tsv", BASICS_TSV), ("ratings.tsv", RATINGS_TSV), ("catalog.csv", CATALOG_CSV)):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        paths[name] = path
    return paths
