"""tracklake: Spark jobs that clean, load and analyse music-catalog deliveries."""
