"""Random forest training, persistence, scoring, evaluation and explainability."""
