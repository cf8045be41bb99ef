SELECT flight.*, ano, mes FROM clean
