"""Models fitted on the price table. All of them use only finite, positive prices."""
