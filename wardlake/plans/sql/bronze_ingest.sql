-- The load time and the batch id are left out, since they differ from run to run.
SELECT *, 'hospital_app' AS _source, 'bronze' AS _layer FROM raw_appointments
