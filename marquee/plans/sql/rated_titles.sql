SELECT tconst, titleType, primaryTitle, startYear, genres, averageRating, numVotes FROM rated
