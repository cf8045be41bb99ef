SELECT flight.* FROM clean WHERE data_do_voo > DATE '2009-01-05'
