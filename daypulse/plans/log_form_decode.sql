SELECT seq, log, reason FROM request_routed
