"""Column functions: batch times, byte decoding, start arguments, JSON statuses."""
