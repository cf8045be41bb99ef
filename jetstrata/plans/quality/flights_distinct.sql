SELECT flight.*, count(*) AS copies FROM clean GROUP BY flight
