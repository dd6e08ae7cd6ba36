"""Reading model exports and lookups, and writing published results."""
