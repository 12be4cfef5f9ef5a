"""Jobs: multi-step plans over whole layers, and one entry point per report over a tables folder."""
