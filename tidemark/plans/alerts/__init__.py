"""Alert rules over the gold layer: current alerts, their digest, and historical replay."""
