SELECT flight.*, message_id, outcome FROM merged_flights
