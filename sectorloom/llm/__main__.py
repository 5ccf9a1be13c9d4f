"""Run a corpus job from the command line."""

from sectorloom import cli
from sectorloom.llm import jobs

if __name__ == "__main__":
    cli.main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
