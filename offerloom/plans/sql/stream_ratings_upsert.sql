$build_ratings
