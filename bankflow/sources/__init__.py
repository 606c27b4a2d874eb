"""Where data comes from and goes to: table storage, landed CSV feeds, layouts."""
