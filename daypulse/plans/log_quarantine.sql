SELECT seq, reason, received_ms FROM request_routed WHERE reason IS NOT NULL
