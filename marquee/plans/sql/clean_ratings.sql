SELECT tconst, averageRating, numVotes FROM ratings
