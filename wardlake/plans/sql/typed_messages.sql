SELECT * EXCLUDE (delivery) FROM typed WHERE delivery = 'main'
