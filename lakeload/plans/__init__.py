"""End-to-end jobs that compose operators and write durable tables."""
