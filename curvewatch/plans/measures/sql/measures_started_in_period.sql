SELECT * FROM measure_starts WHERE date >= DATE '2020-04-01' AND date <= DATE '2020-04-20'
