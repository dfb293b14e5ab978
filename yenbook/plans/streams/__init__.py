"""The streaming jobs, replayed over stored inputs."""
