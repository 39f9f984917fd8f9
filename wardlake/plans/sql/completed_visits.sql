SELECT * EXCLUDE (exact_amount, exact_rating) FROM completed
