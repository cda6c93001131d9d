WITH ratings AS ($build_ratings)
SELECT * FROM ($ranked_neighbours) WHERE rank <= 10
