SELECT file_year, flight.* FROM clean
