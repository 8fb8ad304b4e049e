"""Named jobs over a dataset folder and the compositions they share."""
