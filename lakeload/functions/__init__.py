"""Column and type rules shared by the loads."""
