WITH ratings AS ($build_ratings)
SELECT * FROM ($popularity_ranking) WHERE rank <= 5
