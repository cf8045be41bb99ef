SELECT flight.*, message_id, sent_at, versions, first_delay FROM latest_messages
