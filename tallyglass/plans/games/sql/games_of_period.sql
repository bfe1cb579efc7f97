SELECT * FROM ${games_clean} WHERE year_of_release BETWEEN 2000 AND 2013
