SELECT * FROM flight_records
