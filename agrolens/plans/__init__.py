"""Business jobs over the star: each public function takes (spark, base folder) and returns a DataFrame."""
