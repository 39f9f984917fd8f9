SELECT * EXCLUDE (delivery) FROM filled WHERE delivery = 'main'
