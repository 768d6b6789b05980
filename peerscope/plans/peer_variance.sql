SELECT * FROM peer_variance
