"""The warehouse jobs, composed from operators."""
