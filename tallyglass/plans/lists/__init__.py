"""List processing for per-student grade arrays and free-text form input."""
