SELECT * FROM em_mix
