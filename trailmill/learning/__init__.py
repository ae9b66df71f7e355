"""Machine learning models trained on stored recordings, with DataFrame inputs and outputs."""
