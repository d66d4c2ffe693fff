"""The batch jobs: plan and fetch requests, load responses, rebuild tables and publish them."""
