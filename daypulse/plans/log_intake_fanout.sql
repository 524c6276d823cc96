SELECT seq, route, reason, ts, log_type, mid FROM request_routed
