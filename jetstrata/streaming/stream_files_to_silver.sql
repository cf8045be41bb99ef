SELECT file_name, flight.*, ano, mes FROM clean_records
