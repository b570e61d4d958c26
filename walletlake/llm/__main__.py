from walletlake.catalog import discover_jobs
from walletlake.cli import main
from walletlake.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
