"""Jobs that decode, audit, populate and replay the message log."""
