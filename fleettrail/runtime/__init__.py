"""What jobs need from their surroundings: a session, a file system and scratch space."""
