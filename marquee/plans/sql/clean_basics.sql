SELECT tconst, titleType, primaryTitle, startYear, genres FROM basics
