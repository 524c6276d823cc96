SELECT seq, route AS topic FROM request_routed WHERE reason IS NULL
