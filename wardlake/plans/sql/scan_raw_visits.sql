SELECT * FROM raw_appointments
