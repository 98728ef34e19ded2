SELECT log_id, mid, ts, claimed, is_new FROM events
