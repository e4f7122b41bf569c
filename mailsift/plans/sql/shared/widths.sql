unnest([100, 300, 1000, 3000, 10000])
