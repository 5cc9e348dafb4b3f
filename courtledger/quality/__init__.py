"""Data-quality reports on deliveries, stored tables and the player register."""
