"""A dense ReLU classifier with distributed training and inference on Spark."""
