from bassin.cli import main
from bassin.llm.jobs import JOBS

raise SystemExit(main(jobs={job.__name__: job for job in JOBS}))
