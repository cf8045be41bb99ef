SELECT flight.* FROM clean
