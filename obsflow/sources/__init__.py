"""Tables, the readings topic and the weather service."""
