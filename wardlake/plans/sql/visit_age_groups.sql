SELECT appointment_id, age, age_group FROM visits
