SELECT flight.* FROM yearly_rows
