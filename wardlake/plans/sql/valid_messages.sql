SELECT * EXCLUDE (delivery) FROM valid WHERE delivery = 'main'
