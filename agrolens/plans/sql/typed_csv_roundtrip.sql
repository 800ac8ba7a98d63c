SELECT * FROM farmers
