from campuslake.cli import main

main()
