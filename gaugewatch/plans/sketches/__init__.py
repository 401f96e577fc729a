"""Jobs that compute approximate results using bounded-size sketches."""
