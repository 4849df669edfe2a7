"""Models trained on the warehouse's invoice lines. Feature engineering, fitting and scoring all run as Spark jobs."""
