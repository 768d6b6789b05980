SELECT count(*) AS benchmark_groups, count(*) = 0 AS warn FROM prior_benchmarks
