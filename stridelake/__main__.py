from stridelake.cli import main

main()
