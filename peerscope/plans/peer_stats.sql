SELECT * FROM peer_stats
