SELECT * FROM benchmarks_by_provider
