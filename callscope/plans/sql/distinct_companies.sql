SELECT DISTINCT caller_company FROM clean
