SELECT * FROM roster_base
