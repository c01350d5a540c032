"""Match treated subjects to comparable controls with the same index day."""
