"""Writers: console, text folders, replay-safe keyed stores and fan-out."""
