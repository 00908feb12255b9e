"""The write path: validating submitted readings and publishing messages."""
