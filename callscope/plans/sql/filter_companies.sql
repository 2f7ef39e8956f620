SELECT * FROM clean WHERE caller_company IN ('Halvora Freight', 'Unknown')
